-- The warnings listed by every usable poll; "warning" holds the nine values that identify one.
-- uses: feed_records
SELECT office_id, run_at, response_id, accepted,
    {
        'reg_up': f[1].text,
        'reg_up_ko': coalesce(
            MAP {
                '강원도': '강원특별자치도', '제주도': '제주특별자치도', '전북자치도': '전라북도'
            }[f[2].text],
            f[2].text
        ),
        'reg_id': f[3].text,
        'reg_ko': f[4].text,
        'tm_fc': f[5].to_minute,
        'tm_ef': f[6].to_minute,
        'wrn_id': f[7].text,
        'wrn_lvl': f[8].text,
        'wrn_cmd': f[9].text
    } AS warning,
    f[10].text AS ed_tm
FROM feed_records
WHERE feed = 'current_warnings' AND len(f) >= 10
