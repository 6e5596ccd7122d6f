-- The dollar price versions.
SELECT console AS source_folder, gameid, price, 'USD' AS currency, start_date, end_date FROM price_versions
