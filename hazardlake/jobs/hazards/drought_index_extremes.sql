-- uses: drought_index_archive
SELECT office_id, anldt, anlrst, anlval, hjdcd, if(anlval > 2, 'flood', 'drought') AS hazard,
    data_key, anldt::TIMESTAMP AS created_at, data_key AS updated_at
FROM drought_index_archive
WHERE anlval NOT BETWEEN -2 AND 2
