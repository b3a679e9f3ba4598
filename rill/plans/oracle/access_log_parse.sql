WITH {{access_parsed}}
SELECT seq, ts, package, success, failure, parse_status FROM downloads
