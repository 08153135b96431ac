-- The code of each province on the 'iso' and the 'warning' sheet: its last entry's.
SELECT sheet, region_name, code
FROM region_mappings
QUALIFY row_number() OVER (PARTITION BY sheet, region_name ORDER BY entry_no DESC) = 1
