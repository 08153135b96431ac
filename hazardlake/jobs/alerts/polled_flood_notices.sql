-- The flood notices of every usable poll, as given, each with its alert text.
-- uses: feed_records
SELECT run_at, response_id, pos, accepted,
    f[1].raw AS notice_no, f[2].raw AS sttnm, f[3].raw AS ancdt, f[4].raw AS ancnm,
    f[5].raw AS kind, f[6].raw AS obsnm, f[7].raw AS rvrnm, f[8].raw AS sttcurdt,
    f[9].raw AS sttcurhgt, f[10].raw AS sttcursealvl, f[11].raw AS wrnaranm,
    concat_ws(chr(10),
        '*' || coalesce(kind, 'N/A') || '*',
        '발표 일시: ' || coalesce(ancdt, 'N/A'),
        '발표자: ' || coalesce(ancnm, 'N/A'),
        '예보 번호: ' || coalesce(notice_no, 'N/A'),
        '지점: ' || coalesce(obsnm, 'N/A'),
        '강명: ' || coalesce(rvrnm, 'N/A'),
        '현재 일시: ' || coalesce(sttcurdt, 'N/A'),
        '현재 수위: ' || coalesce(sttcurhgt, 'N/A'),
        '현재 해발 수위: ' || coalesce(sttcursealvl, 'N/A'),
        '주의 지역: ' || coalesce(wrnaranm, 'N/A')
    ) AS message
FROM feed_records
WHERE feed = 'flood_notices'
