-- uses: load_fbs_acts
SELECT * FROM load_fbs_acts
