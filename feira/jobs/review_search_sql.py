"""DuckDB SQL for the default keyword search, using a full scan of the reviews."""

from __future__ import annotations

from feira.plans.orders_sql import REVIEWS


def _matching_words_sql(text_col: str) -> str:
    normalized_expr = (
        f"translate(lower(coalesce({text_col}, '')), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc')"
    )
    tokens_expr = rf"regexp_extract_all({normalized_expr}, '[\p{{L}}\p{{Nd}}]+')"
    return f"list_filter({tokens_expr}, lambda word: word IN ('atraso', 'entrega', 'defeito', 'pessimo'))"


KEYWORD_SEARCH = f"""
SELECT review_id, len(title) AS title_hits, len(message) AS message_hits, 3 * len(title) + len(message) AS score,
    list_sort(list_distinct(title || message)) AS matched_terms
FROM (
    SELECT review_id, {_matching_words_sql("review_comment_title")} AS title, {_matching_words_sql("review_comment_message")} AS message
    FROM {REVIEWS}
) WHERE len(title || message) > 0
"""
