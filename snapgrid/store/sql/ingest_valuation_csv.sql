WITH {{valuation_verdicts}}
SELECT * FROM verdicts
