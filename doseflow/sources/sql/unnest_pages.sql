-- with page_elements as elements
-- with element_fields
SELECT * FROM element_fields
