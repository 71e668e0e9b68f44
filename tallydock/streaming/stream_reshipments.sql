-- uses: load_reshipments
SELECT * FROM load_reshipments
