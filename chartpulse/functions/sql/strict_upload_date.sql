CASE WHEN regexp_full_match(upload_date, '\d{4}-\d\d-\d\d') AND upload_date >= '0001'
    THEN try_cast(upload_date AS DATE) END
