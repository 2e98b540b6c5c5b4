SELECT file_id, record_no::INTEGER AS record_no, datum, numbers[1]::DOUBLE AS m01ab,
       numbers[2]::DOUBLE AS m01ae,
       numbers[3]::DOUBLE AS n02ba, numbers[4]::DOUBLE AS n02be, numbers[5]::DOUBLE AS n05b,
       numbers[6]::DOUBLE AS n05c, numbers[7]::DOUBLE AS r03, numbers[8]::DOUBLE AS r06,
       year, month, weekday_name, well_formed
FROM file_records
