SELECT * FROM $run_both_reports_literal
