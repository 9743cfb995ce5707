"""Reports and jobs: functions of DataFrames, plus runners from a folder of tables."""
