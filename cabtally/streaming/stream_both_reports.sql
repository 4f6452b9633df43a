SELECT * FROM $run_both_reports
