-- with dated_doses
SELECT dose.id, dia, idade, vaccine.descricao AS vacina, place.nome AS municipio,
       place.uf_sigla AS uf, home.nome AS residencia, site.descricao AS local_anatomico
FROM dated_doses dose
LEFT JOIN wh_paciente patient ON patient.id = paciente_fk
LEFT JOIN wh_municipio home ON home.codigo = patient.municipio_fk
LEFT JOIN wh_estabelecimento facility ON facility.id = estabelecimento_fk
LEFT JOIN wh_municipio place ON place.codigo = facility.municipio_fk
LEFT JOIN wh_vacina vaccine ON vaccine.id = vacina_fk
LEFT JOIN wh_codigo site ON site.tabela = 'LocalAplicacao' AND site.codigo = local_aplicacao_fk
