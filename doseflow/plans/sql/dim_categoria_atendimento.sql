-- with code_dimensions
SELECT codigo, descricao FROM code_dimensions WHERE tabela = 'CategoriaAtendimento'
