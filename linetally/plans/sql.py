"""DuckDB SQL fragments for the text-processing rules, used to build the reference queries.

These implement the rules step by step and share no code with the Spark expressions, so
comparing the two provides an independent check.
"""

TRIMMED_LINE = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')"
LINE_FILTER = "line <> '' AND NOT starts_with(line, '<')"


def utf16_length(expr: str) -> str:
    """Return SQL for the length of a string expression in UTF-16 code units."""
    return rf"length(regexp_replace({expr}, '[\x{{10000}}-\x{{10FFFF}}]', 'xx', 'g'))::INTEGER"


def decode_utf8(blob: str) -> str:
    """Return SQL that decodes a blob as UTF-8, replacing each malformed sequence with U+FFFD."""
    cont_byte = "[89AB]."
    three_byte_prefix = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{cont_byte})"
    four_byte_prefix = f"(?:F0[9AB].|F48.|F[1-3]{cont_byte})"
    valid_pattern = f"[0-7].|(?:C[2-9A-F]|D.){cont_byte}|{three_byte_prefix}{cont_byte}|{four_byte_prefix}{cont_byte}{cont_byte}"
    sequences = f"regexp_extract_all(hex({blob}), '{valid_pattern}|{three_byte_prefix}|{four_byte_prefix}(?:{cont_byte})?|..')"
    sanitized = f"[if(regexp_full_match(s, '{valid_pattern}'), s, 'EFBFBD') FOR s IN {sequences}]"
    return f"coalesce(try(decode({blob})), decode(unhex(array_to_string({sanitized}, ''))))"


def select_phrases(relation: str) -> str:
    """Return a subquery that filters lines and replaces ``line`` with the trimmed ``phrase``."""
    return f"(SELECT * EXCLUDE (line), {TRIMMED_LINE} AS phrase FROM {relation} WHERE {LINE_FILTER})"


def split_phrase(phrase: str) -> str:
    """Return SQL that tokenizes a phrase into a list by splitting on each separator in turn."""
    tokens = f"[{phrase}]"
    for separator in "[]() ,!.;:":
        trimmed = f"rtrim(p, '{separator}')"
        split_expr = f"CASE WHEN p <> '' AND {trimmed} = '' THEN [] ELSE split({trimmed}, '{separator}') END"
        tokens = f"flatten(list_transform({tokens}, lambda p: {split_expr}))"
    return tokens


def select_words(relation: str) -> str:
    """Return a subquery exploding ``line`` into ``word_no`` and ``word``, keeping empty words."""
    return _unnest_words(relation, split_phrase("phrase"))


def select_nonempty_words(relation: str) -> str:
    """Return a subquery like :func:`select_words`, excluding empty words."""
    tokens = "regexp_split_to_array(phrase, '[][() ,!.;:]')"
    return _unnest_words(relation, f"[p FOR p IN {tokens} IF p <> '']")


def select_word_counts(relation: str, groups: str = "") -> str:
    """Return a ``(word, count)`` subquery. ``groups`` must be empty or end with a comma."""
    return f"(SELECT {groups} word, count(*) AS count FROM {select_words(relation)} GROUP BY ALL)"


def select_store_tables(relation: str) -> str:
    """Return a subquery that computes the three store tables as ``(section, item, amount)``."""
    return f"""(
        SELECT DISTINCT 'phrase_size' AS section, phrase AS item, {utf16_length("phrase")} AS amount
        FROM {select_phrases(relation)}
        UNION ALL
        SELECT unnest(['word_size', 'word_count']), word, unnest([{utf16_length("word")}, count])
        FROM {select_word_counts(relation)}
    )"""


def select_top_lists(relation: str, groups: str = "") -> str:
    """Return a subquery for the three top-5 lists. ``groups`` must be empty or end with a comma."""
    return f"""(
        SELECT {groups} section, {place(f"{groups} section", "amount DESC, item")}, item, amount
        FROM (
            SELECT DISTINCT {groups} 'longest_phrases' AS section, phrase AS item,
                {utf16_length("phrase")} AS amount
            FROM {select_phrases(relation)}
            UNION ALL
            SELECT {groups} unnest(['longest_words', 'common_words']), word,
                unnest([{utf16_length("word")}, count])
            FROM {select_word_counts(relation, groups)}
        )
        QUALIFY place <= 5
    )"""


def place(groups: str, order_by: str) -> str:
    """Return a ``row_number()`` window expression aliased as ``place``."""
    return f"row_number() OVER (PARTITION BY {groups} ORDER BY {order_by})::INTEGER AS place"


def select_word_list(list_name: str) -> str:
    """Return a subquery that selects a word list's distinct lowercase terms as ``word``."""
    return f"""(
        SELECT DISTINCT lower(term) AS word FROM word_lists
        WHERE list_name = '{list_name}' AND term IS NOT NULL
    )"""


def _unnest_words(relation: str, tokens: str) -> str:
    return f"""(
        SELECT * EXCLUDE (phrase, pieces), generate_subscripts(pieces, 1)::INTEGER AS word_no,
            lower(unnest(pieces)) AS word
        FROM (SELECT *, {tokens} AS pieces FROM {select_phrases(relation)})
    )"""


WORDS_IN_LINE = f"CASE WHEN {LINE_FILTER} THEN len({split_phrase(TRIMMED_LINE)}) END"

GENRE_LINES = (
    "(SELECT genre, line FROM corpus_lines LEFT JOIN corpus_files USING (file_id))"
)

VISIBLE_FILES = "(SELECT * FROM inbox_files WHERE left(file_name, 1) NOT IN ('_', '.'))"

INBOX_LINES = rf"""(
    SELECT * EXCLUDE (body, parts, lines), generate_subscripts(lines, 1) AS line_no,
        unnest(lines) AS line
    FROM (
        SELECT *,
            regexp_split_to_array(regexp_replace(body, '^\x{{FEFF}}', ''), '\r\n|\r|\n') AS parts,
            CASE WHEN parts[-1] = '' THEN array_pop_back(parts) ELSE parts END AS lines
        FROM {VISIBLE_FILES}
    )
)"""

RECORD_LINES = f"""(
    SELECT *, {decode_utf8("msg_key")} AS sender, {decode_utf8("msg_value")} AS line FROM topic_records
)"""

TOPIC_LINES = f"(SELECT * FROM {RECORD_LINES} WHERE topic = 'word-count-topic')"

TIMED_LINES = f"""(
    SELECT *, make_timestamp(epoch_us(msg_ts)) AS utc, utc::DATE AS msg_date,
        date_trunc('hour', utc) AS hour_start
    FROM {TOPIC_LINES} WHERE msg_ts IS NOT NULL
)"""

STORED_TABLES_UNION = """(
    SELECT 'phrase_size' AS section, phrase AS item, size::BIGINT AS amount FROM stored_phrase_sizes
    UNION ALL SELECT 'word_size', word, size FROM stored_word_sizes
    UNION ALL SELECT 'word_count', word, count FROM stored_word_counts
)"""
