-- uses: labelled_history
SELECT DISTINCT md5(employer) AS employer_sk, employer AS employer_name FROM labelled_history
