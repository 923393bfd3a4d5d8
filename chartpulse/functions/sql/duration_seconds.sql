CASE WHEN regexp_full_match(
        duration_text, 'P(\d{1,9}W)?(\d{1,9}D)?(T(\d{1,9}H)?(\d{1,9}M)?(\d{1,9}S)?)?'
    ) AND right(duration_text, 1) NOT IN ('P', 'T')
    THEN list_sum(list_transform(
        regexp_extract_all(duration_text, '\d+[A-Z]'),
        lambda part: part[:-2]::BIGINT * MAP {'W': 604800, 'D': 86400, 'H': 3600, 'M': 60, 'S': 1}[part[-1]]
    ))::BIGINT END
