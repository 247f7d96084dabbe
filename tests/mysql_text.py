"""Reading back the MySQL statements on single rows, as a server in its default SQL mode would."""

from __future__ import annotations

import re

COLUMNS = ["customer_id", "customer_name", "reg_email", "reg_mob", "reg_status"]
#: What a backslash and a letter stand for inside quotes; any other character stands for itself.
ESCAPED = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}
TOKEN = re.compile(r"\s*(?:'((?:[^'\\]|\\.|'')*)'|(-?\d+)|([A-Za-z_]+)|([(),=]))", re.S)


def tokens(sql: str) -> list:
    """(kind, value) of every token; fails on anything left over."""
    out, at = [], 0
    while at < len(sql):
        m = TOKEN.match(sql, at)
        assert m, f"not MySQL at {at}: {sql[at:at + 40]!r}"
        text, number, word, sign = m.groups()
        if text is not None:
            out.append(("text", re.sub(r"\\(.)|''", lambda e: ESCAPED.get(e[1], e[1]) if e[1] else "'", text, flags=re.S)))
        elif number is not None:
            out.append(("number", int(number)))
        elif word is not None and word.upper() == "NULL":
            out.append(("null", None))
        else:
            out.append(("word", word or sign))
        at = m.end()
    return out


def run(sql: str, table: dict) -> None:
    """Apply one statement to ``table``, a dict of key to the other four values."""
    kinds, found = zip(*tokens(sql))
    words = " ".join(w for k, w in zip(kinds, found) if k == "word")
    values = [v for k, v in zip(kinds, found) if k != "word"]
    if words == f"INSERT INTO customer_details ( {' , '.join(COLUMNS)} ) VALUES ( , , , , )":
        assert values[0] not in table, "duplicate key"
        table[values[0]] = tuple(values[1:])
    elif words == f"UPDATE customer_details SET {' = , '.join(COLUMNS[1:])} = WHERE customer_id =":
        assert values[4] in table
        table[values[4]] = tuple(values[:4])
    else:
        assert words == "DELETE FROM customer_details WHERE customer_id =", words
        del table[values[0]]
