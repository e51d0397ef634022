"""Find record boundaries in a chunk of CSV bytes using quote parity.

Only an odd-length run of quotes can change the quoting state. After a comma or line break it
toggles the state, either opening a field or closing one that ends in that character. Anywhere else
it resets the state to unquoted, whether it is a closing quote or a bare one such as an inch mark.
"""

import numpy as np

_QUOTE, _COMMA, _LF, _CR = b'",\n\r'


class ParsedChunk:
    """A parsed chunk of complete lines, assumed to start in a quoted field if ``inside`` is set.

    ``starts`` holds the offsets of records that begin in the chunk. ``ends`` holds the end offsets,
    excluding the line break, of those that also end in it. Empty lines are skipped.
    """

    def __init__(self, data: bytes, inside: bool = False):
        buffer = np.frombuffer(data if data.endswith(b"\n") else data + b"\n", np.uint8)
        quote_offsets = np.flatnonzero(buffer == _QUOTE)
        run_starts = quote_offsets[np.diff(quote_offsets, prepend=-2) > 1]
        run_ends = quote_offsets[np.diff(quote_offsets, append=len(buffer) + 1) > 1]
        # Index -1 wraps to the final line feed, which doubles as the one before the first line.
        follows_delimiter = np.isin(buffer[run_starts - 1], (_COMMA, _LF))
        precedes_delimiter = (buffer[run_ends + 1] == _COMMA) | _is_line_end(
            buffer, run_ends + 1
        )

        is_odd_run = (run_ends - run_starts) % 2 == 0
        toggles = np.cumsum(is_odd_run & follows_delimiter) + inside
        toggles_at_reset = np.maximum.accumulate(
            np.where(is_odd_run & ~follows_delimiter, toggles, 0)
        )
        in_quotes = np.append(inside, (toggles - toggles_at_reset) % 2 == 1)
        is_bare = ~in_quotes[:-1] & ~follows_delimiter
        self.ends_inside = bool(in_quotes[-1])
        self.has_bare_quote = bool(is_bare.any())
        self.has_text_after_quote = bool(
            (~is_bare & ~in_quotes[1:] & ~precedes_delimiter).any()
        )

        line_breaks = np.flatnonzero(buffer == _LF)
        line_breaks = line_breaks[~in_quotes[np.searchsorted(run_starts, line_breaks)]]
        starts = line_breaks + 1 if inside else np.append(0, line_breaks + 1)
        starts = starts[starts < len(buffer)]
        self.starts = starts[~_is_line_end(buffer, starts)]
        next_break_indices = np.searchsorted(line_breaks, self.starts)
        ends = line_breaks[next_break_indices[next_break_indices < len(line_breaks)]]
        self.ends = ends - (buffer[ends - 1] == _CR)


def _is_line_end(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return buffer[offsets + (buffer[offsets] == _CR)] == _LF
