-- Every loaded customer row, cleaned. Among the rows of one id, the lowest precedence wins.
SELECT
  lower(trim(COLUMNS(['customer_id', 'email', 'gender', 'acquisition_channel', 'loyalty_tier']),
    ' ')),
  upper(trim(COLUMNS(['region', 'state', 'country']), ' ')),
  trim(COLUMNS(['phone', 'postal_code']), ' '),
  array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
    lower(trim(COLUMNS(['first_name', 'last_name', 'city']), ' ')),
    '(?s).*?([ \t\n\r!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>]|$)')], ''),
  date_of_birth, signup_date, is_active IS NOT FALSE AS is_active, _source_file, _loaded_at,
  row_number() OVER (ORDER BY r._loaded_at DESC NULLS FIRST, r.customer_id DESC, r.first_name DESC,
    r.last_name DESC, r.email DESC, r.phone DESC, r.date_of_birth DESC, r.gender DESC,
    r.signup_date DESC, r.acquisition_channel DESC, r.region DESC, r.city DESC, r.state DESC,
    r.postal_code DESC, r.country DESC, r.loyalty_tier DESC, r.is_active DESC,
    r._source_file DESC) AS precedence
FROM raw_customers r
WHERE r.customer_id IS NOT NULL
