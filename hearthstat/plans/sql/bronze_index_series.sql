-- uses: downloaded_rates
SELECT series, year, month, value FROM downloaded_rates WHERE age = 1
