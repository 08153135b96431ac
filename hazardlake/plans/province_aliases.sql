-- The standard name of each other spelling: its last entry's.
SELECT raw_sido, region_name
FROM region_mappings
WHERE sheet = 'alias'
QUALIFY row_number() OVER (PARTITION BY raw_sido ORDER BY entry_no DESC) = 1
