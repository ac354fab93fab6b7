-- Strict local@domain.tld format on the trimmed email.
WITH latest AS (
  SELECT trim(user_id) AS user_id, email
  FROM (SELECT *, row_number() OVER (
          PARTITION BY trim(user_id)
          ORDER BY _loaded_at DESC, (_source_file LIKE '%/incremental/%') DESC,
                   _source_file DESC, _row_number DESC,
                   customer_name DESC NULLS LAST, dob DESC NULLS LAST, gender DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST, kyc_status DESC NULLS LAST, registration_date DESC NULLS LAST, is_student DESC NULLS LAST, corporate_id DESC NULLS LAST) AS rn
        FROM riders WHERE user_id IS NOT NULL AND trim(user_id) <> '') WHERE rn = 1
)
SELECT user_id,
       coalesce(regexp_full_match(trim(email), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false)
         AS email_ok
FROM latest
