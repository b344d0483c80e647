-- uses: daily_spend
WITH centred AS (
    SELECT *, median(spend::DECIMAL(30, 8)) OVER ad AS centre
    FROM daily_spend
    WINDOW ad AS (PARTITION BY platform, ad_id)
    QUALIFY count(*) OVER ad >= 7
)
SELECT platform, ad_id, day, spend, centre::DOUBLE AS median_spend, spread::DOUBLE AS deviation,
    (spend - centre) / spread AS score
FROM (SELECT *, median(abs(spend - centre)) OVER (PARTITION BY platform, ad_id) AS spread FROM centred)
WHERE spread > 0 AND abs(spend - centre) > 5 * spread
