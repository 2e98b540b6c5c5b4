SELECT outlet_id, list_sort(list_distinct(list(year))) AS years FROM sales GROUP BY outlet_id
