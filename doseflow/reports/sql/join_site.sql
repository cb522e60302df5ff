SELECT id, local_aplicacao_fk, descricao AS local_anatomico
FROM wh_aplicacao JOIN wh_codigo ON tabela = 'LocalAplicacao' AND codigo = local_aplicacao_fk
