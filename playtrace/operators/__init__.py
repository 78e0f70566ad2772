"""DataFrame-to-DataFrame operators over event logs, labels and predictions.

Modules:

- ``sequence``: per-session neighbours, gaps, order audits and global row ids,
  computed over sub-session chunks so one long session never fills a task;
- ``features``: segment summary and per-session behaviour features;
- ``sessions``: validity, cleaning, hash-bucket sampling and splitting, key joins;
- ``labels``: answer keys, the label matrix and label checks;
- ``explore``: filters, counts, crosstabs, neighbourhoods and previews;
- ``durations``: play-time statistics and histograms;
- ``metrics``: multi-label evaluation;
- ``quality``: data-quality reports.
"""
