-- The deal rows with a disclosed share above 100 million.
SELECT * FROM masked_deals WHERE disclosed_value > 100
