"""Jobs over stored feeds: each function takes a session and the folder holding the tables.

``downloads`` holds the download monitor's reports, ``tokens`` the sequence
detector's, ``edits`` the edit-volume job's.  The continuous forms of the same
jobs are in ``rill.streaming.jobs``.
"""
