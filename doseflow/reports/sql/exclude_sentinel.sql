-- with join_site
SELECT * FROM join_site WHERE local_anatomico <> 'Sem registro no sistema de informação de origem'
