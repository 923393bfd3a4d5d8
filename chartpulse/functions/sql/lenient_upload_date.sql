CASE WHEN regexp_full_match(
        upload_date,
        ' *(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d{8}|\d\d/\d\d/\d{4}|[A-Za-z]{3} \d\d?, \d{4}) *'
    ) AND NOT regexp_matches(upload_date, '^ *0000|0000 *$')
    THEN try_strptime(
        trim(upload_date, ' '), ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d', '%Y%m%d', '%b %d, %Y']
    )::DATE END
