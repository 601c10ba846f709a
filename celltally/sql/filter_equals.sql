-- Raw indicator rows of the mobile service's quality indicators, raw text compared.
SELECT * FROM indicator_records WHERE servico = 'Telefonia Móvel' AND tipo = 'Indicador IQS'
