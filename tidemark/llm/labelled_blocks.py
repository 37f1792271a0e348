"""Labelled text blocks that the page classifier learns from.

One line for each page, made up after common page layouts; its blocks are in
order, written as ``words/linked words``, with ``*`` after those that belong to the
main text.  ``article``, ``outside`` and ``furniture`` before a block name its
place, which then holds for the rest of the line; a line starts with no known place.
"""

PAGES = """
2/2 1/1 1/1 3/3 9/0* 64/0* 88/3* 51/0* 12/0* 73/1* 6/6 5/5 8/2
1/1 2/2 1/1 7/0* 24/0* 31/2* 19/0* 5/0* 42/0* 3/3 4/4 4/4 11/3
3/3 2/2 14/14 12/12 16/16 11/11 13/13 2/2 9/5
4/4 11/0* 120/4* 95/0* 3/0* 77/2* 102/5* 2/2 2/2 10/1
1/1 1/1 1/1 1/1 6/0 8/8 7/7 9/9 6/6 3/0 5/5 7/7
2/1 5/0* 18/0* 22/0* 17/1* 28/0* 9/0* 33/0* 4/4 6/6
3/3 3/3 3/0 15/15 4/0 12/12 4/0 17/17 4/0 2/2
8/8 13/0* 210/9* 4/0* 160/0* 47/47 190/3* 36/1* 5/5 5/5 3/3
2/0 3/3 2/2 3/0 4/4 1/1 2/0 1/1 2/2 3/2
article 8/0* 55/0* 2/0* 3/0* 1/0* 71/2* 1/0* furniture 9/0 6/1
furniture 1/1 1/1 1/1 8/0 article 10/0* 1/0* 4/0* 2/0* furniture 12/0
furniture 2/2 3/3 article 6/0* 33/0* 7/7* 41/0* 18/18* 29/0* 3/2* 60/0* furniture 4/0 25/0
furniture 12/0 44/0 article 5/0* 2/0* 90/1* furniture 38/0 61/1 27/0 article 14/0* 30/0* furniture 16/2
furniture 7/7 outside 3/0 24/0 article 7/0* 12/0* 66/0* outside 18/0 40/2 6/6 furniture 5/1
outside 2/2 35/0 article 3/0* 1/0* 1/0* outside 52/1 9/0 furniture 80/0
furniture 30/0 55/3 70/0 90/2 28/0 3/0 2/2
article 9/0* 20/1* 15/0* 5/5 6/6 4/4 7/7 5/5 furniture 3/3 3/3
article 7/0* 3/1* 10/3* 12/5* 2/1* 30/9* 8/3* 4/0* furniture 5/0 3/0
article 5/1* 6/2* 9/4* 25/10* 3/1* 1/0* 14/6* outside 20/6 9/2 furniture 7/2
1/1 2/2 9/0* 40/8* 28/7* 35/9* 19/5* 50/11* 3/3 2/2 4/2
2/2 3/3 12/0* 31/7* 6/1* 45/12* 22/6* 38/4* 3/0 2/2 2/0 1/0
1/0 2/0 1/0 3/0 2/0 4/0 2/0 1/0 2/0 3/0
2/0 1/0 3/1 2/1 5/2 4/2 6/3 3/1 2/0 8/5 9/4 4/2
article 4/0* 8/0* 6/0* 5/0* 3/0* outside 1/1 1/0 furniture 2/0 100/0
"""

PLACES = {"furniture": -1, "outside": 0, "article": 2}


def read_blocks(pages: str) -> list[dict]:
    """Rows of page, block, place, words, linked (share) and main (0 or 1)."""
    rows = []
    for page, line in enumerate(pages.strip().splitlines()):
        place = 1
        for block, entry in enumerate(line.split()):
            if entry in PLACES:
                place = PLACES[entry]
                continue
            words, linked = map(int, entry.rstrip("*").split("/"))
            rows.append({"page": page, "block": block, "place": place, "words": words, "linked": linked / words,
                         "main": float(entry.endswith("*"))})
    return rows


LABELLED_BLOCKS = read_blocks(PAGES)
