"""Row and table operators: validation, features, ranks, joins, marts, reports, pages, audits, scoring."""
