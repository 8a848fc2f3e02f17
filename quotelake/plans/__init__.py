"""Jobs: functions of (spark, folder) that read the quote tables in ``folder``
and return a result DataFrame.  Jobs that write data write into a fresh
folder of the session's workspace and return what they read back."""
