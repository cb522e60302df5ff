-- The UTC day of every date text that occurs in the feed or among the stored doses.
WITH texts AS (
    SELECT data_vacina AS written FROM dose_feed UNION SELECT data_aplicacao FROM wh_aplicacao
), parts AS (
    SELECT written, unnest(regexp_extract(
        written,
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.\d+)?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['d', 'h', 'm', 's', 'sign', 'offset_h', 'offset_m']))
    FROM texts
), moments AS (
    SELECT written, try_cast(d AS DATE) + to_minutes(
        ('0' || h)::INT * 60 + ('0' || m)::INT
        - (sign || '1')::INT * (('0' || offset_h)::INT * 60 + ('0' || offset_m)::INT)) AS moment
    FROM parts
    WHERE d >= '0001' AND h < '24' AND m < '60' AND s < '60'
      AND offset_h || offset_m <= '1800' AND offset_m < '60'
)
SELECT written, moment::DATE AS dia FROM moments
