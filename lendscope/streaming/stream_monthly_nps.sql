-- uses: nps_monthly_trend
SELECT * FROM nps_monthly_trend
