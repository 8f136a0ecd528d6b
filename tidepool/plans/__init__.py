"""Jobs of the message-stream system, each a function of (spark, folder).

``folder`` holds the landed tables (``feed_log``, ``text_log``, ``socket_lines``,
``group_commits``) as Parquet.  Every job reads whole tables and returns a DataFrame; the
``*_of`` cores take DataFrames instead, static or streaming, and are what the streaming jobs
in ``tidepool.streaming`` run.
"""
