WITH {{served}}
SELECT seq, ts, day, client, package, file, status, bytes, success, failure FROM served
