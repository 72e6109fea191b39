"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns are
never read, regardless of name, and the filters pass them through unchanged. Null text is treated
as empty, text is never truncated, and empty input produces empty output.

The two classifiers score each row independently. The other operators identify documents by id and
follow ``corpus.deduplicate_by_id``: rows with a null id are dropped, and one row is kept per id.
"""
