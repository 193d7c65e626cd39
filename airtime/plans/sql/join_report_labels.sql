WITH
-- @common
SELECT * FROM (
    SELECT *, is_prime AS prime_value, is_live AS live_value,
           CASE lower(rtrim(medal_ceremony)) WHEN 'medal' THEN 'Medal' WHEN 'non-medal' THEN 'Non-Medal' END
               AS medal_value
    FROM model
    WHERE lower(rtrim(channel)) IN (SELECT k FROM allowed))
WHERE is_prime IN ('Prime', 'Non-Prime') AND is_live IN ('LIVE', 'OTHER') AND medal_value IS NOT NULL
