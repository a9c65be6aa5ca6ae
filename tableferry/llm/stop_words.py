"""Common stop words for English, German, French and Spanish."""

_ENGLISH = """
    a about an and are as at be been but by can for from had has have he her his i if in is it its not of on or
    our she that the their there they this to was we were when which who will with would you your
"""
_GERMAN = """
    als am auch auf aus bei das dass dem den der des die ein eine einen er es für im ist mit nach nicht sich sie
    sind um und von war wie wird zu
"""
_FRENCH = "au aux avec ce dans de du elle en est et il la le les ne nous par pas plus pour que qui se sont sur un une à"
_SPANISH = "al como con del el las lo los más no o para pero por su sus una y"

STOP_WORDS = frozenset(f"{_ENGLISH} {_GERMAN} {_FRENCH} {_SPANISH}".split())
