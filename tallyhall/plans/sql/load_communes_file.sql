SELECT code, nom, code_departement, code_region, population, centre.lon, centre.lat
FROM communes
WHERE code <> '' AND nom <> ''
