-- uses: text_columns
SELECT * FROM text_columns WHERE feed <> 'clickstream'
