"""Jobs: functions of (spark, folder) that read the input tables of a folder and return a result DataFrame."""
