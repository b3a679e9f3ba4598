WITH {{served}},
named AS (
  SELECT day, regexp_extract(file, '(?s)^(.+)-([0-9]{1,9}(?:\.[0-9]{1,9})*)$', 1) AS app,
         string_split(regexp_extract(file, '(?s)^(.+)-([0-9]{1,9}(?:\.[0-9]{1,9})*)$', 2), '.') AS version
  FROM served WHERE success = 1
),
daily AS (
  SELECT app, day, version::INTEGER[] AS version, count(*) AS downloads
  FROM named WHERE app <> '' GROUP BY ALL
)
SELECT app, day, array_to_string(version, '.') AS version, downloads,
       downloads / sum(downloads) OVER (PARTITION BY app, day) AS share,
       (SELECT count(DISTINCT o.version) FROM daily o
        WHERE o.app = d.app AND o.day <= d.day AND o.version > d.version) AS newer
FROM daily d
