try_cast(view_count::HUGEINT + 5 * like_count::HUGEINT + 10 * comment_count::HUGEINT + 100 AS BIGINT)
