"""DataFrame-to-DataFrame operators that can be chained with ``df.transform``.

There is no implicit index. Row labels are regular columns specified by ``index``. Rows are sorted
by ``order_by``, ascending with nulls last, which must uniquely identify each row within a series.
"""
