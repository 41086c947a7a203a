-- uses: load_rule_files
SELECT * FROM load_rule_files WHERE file_name = 'skill_exclusions.csv'
