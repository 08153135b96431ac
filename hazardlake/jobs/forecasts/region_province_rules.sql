-- Patterns of region ids with their province, in the order in which they are tried.
SELECT * FROM (
    VALUES
        (1, '11B10101', '서울특별시'),
        (2, '11C20404', '세종특별자치시'),
        (3, '11C20401', '대전광역시'),
        (4, '11H10701', '대구광역시'),
        (5, '11H20101', '울산광역시'),
        (6, '11H20201', '부산광역시'),
        (7, '11F20501', '광주광역시'),
        (8, '11B20201.*|11A00101.*', '인천광역시'),
        (9, '11E00101|11E00102', '경상북도'),
        (10, '11B.*', '경기도'),
        (11, '11C10.*', '충청북도'),
        (12, '11C20.*', '충청남도'),
        (13, '11D.*', '강원도'),
        (14, '11F10.*|21F1.*', '전라북도'),
        (15, '11F20.*|21F2.*', '전라남도'),
        (16, '11G0.*', '제주특별자치도'),
        (17, '11H10.*', '경상북도'),
        (18, '11H20.*', '경상남도'),
        (19, '.*', '북한')
) AS rules (rule_no, pattern, province)
