"""A plain reading of one quoted-CSV line, used as the expected result in tests."""

from __future__ import annotations


def split_quoted_csv(line: str, sep: str = ",") -> list[str | None]:
    """Fields of one line: quoted fields unwrapped (doubled quotes become one), empty unquoted as None.

    A quote opens a quoted field only at the start of a field; elsewhere it is
    an ordinary character. A quoted empty field is the empty string.
    """
    fields: list[str | None] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            value = []
            while i < n:
                if line[i] == '"' and i + 1 < n and line[i + 1] == '"':
                    value.append('"')
                    i += 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    value.append(line[i])
                    i += 1
            rest = line.find(sep, i)
            end = n if rest == -1 else rest
            fields.append("".join(value) + line[i:end])
        else:
            rest = line.find(sep, i)
            end = n if rest == -1 else rest
            fields.append(line[i:end] or None)
        if end >= n:
            return fields
        i = end + 1
