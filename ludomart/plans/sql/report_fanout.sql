WITH ${catalog},
${link_counts}
SELECT *, sum(report_rows) OVER (ORDER BY report_rows DESC) / sum(report_rows) OVER () AS running_share
FROM link_counts
