WITH panel AS $proxy_panel
SELECT * FROM $features_of_panel
