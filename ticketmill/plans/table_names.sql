-- The five tables of a load, with their numbers of columns.
SELECT * FROM (
    VALUES ('issues', 22), ('issues__etiquettes', 3), ('issues__commentaires', 6),
           ('issues__custom_fields', 5), ('issues__changelog', 9)
) AS names (table_name, column_count)
