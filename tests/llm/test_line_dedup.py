import re
from collections import defaultdict

from tastegrid.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import documents, edge_case_rows, pairs, generate_text


def normalize_line(line):
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))


def test_line_dedup_matches_brute_force(spark, at_any_size):
    footer = "É" + "abc" * 13
    rare_line = "shared by only four documents, so it stays"
    short_line = "é" * 39
    rows = [
        (n, f"{generate_text(n, 20)}\n{footer}\n{short_line}\n\n \t{footer.upper()}\r")
        for n in range(30)
    ]
    rows += [
        (n, f"{rare_line}\n{rare_line}\n{footer.lower()}") for n in (40, 41, 42, 43, 43)
    ]
    rows += [
        (-1, footer),
        (None, footer),
        (-2, f"{footer}\nkept\n" * 20_000),
        *edge_case_rows(),
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_id_by_line = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    assert canonical_id_by_line == {footer: 29}

    result = drop_repeated_lines(documents(spark, rows)).collect()
    assert pairs(result) == pairs(rows)
    for row in result:
        lines = (row.text or "").split("\n")
        keep_mask = [
            canonical_id_by_line.get(normalize_line(line), row.doc_id) == row.doc_id
            for line in lines
        ]
        assert row.n_lines == len(lines)
        assert row.dropped_lines == [
            pos for pos, keep in enumerate(keep_mask) if not keep
        ]
        assert row.kept_text == "\n".join(
            line for line, keep in zip(lines, keep_mask) if keep
        )
