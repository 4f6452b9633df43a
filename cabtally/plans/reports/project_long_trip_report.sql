SELECT * FROM $long_trip_report
