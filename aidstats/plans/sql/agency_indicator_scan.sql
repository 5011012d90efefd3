-- agency_indicator_scan: the analysis's result stated over the raw tables.
SELECT agency, id, indicator, description, valuedate, acceptedvalue, targetmmr, retrieved_at FROM indicator_values WHERE agency = 'HRA'
