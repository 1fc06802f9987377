"""Language detection and sentiment lexicons for accommodation reviews in six languages.

An entry ending in `*` is a stem and matches any suffix.
"""

from typing import NamedTuple


class Lexicon(NamedTuple):
    """Space-separated stop words and positive, negative and negation terms for one language."""

    common: str
    praise: str
    complaint: str
    negation: str


LEXICONS = {
    "en": Lexicon(
        common="and but for from had is it of our the this to very was we were with",
        praise="""amazing bargain beautiful* calm* clean comfortabl* cosy cozy easy enjoy* excellent fair fantastic
            favorite favourite fresh friendly good great helpful kind love* nice* patient perfect* pleasant quiet*
            recommend* safe secure sparkl* spotless* thank* tidy welcom* wonderful*""",
        complaint="""awake awful* bad* bother* broken cramped dangerous dirt* disappoint* dust* earplug* filth* loud*
            missing mop noisy overpriced problem* robbed rude* sadly sketchy smelly steep stolen terribl* theft
            uncomfortabl* unfriendly unsafe woke worrie* wors*""",
        negation="cannot hardly never no not without n't n’t",
    ),
    "es": Lexicon(
        common="con del el era es estaba fue la las los muy nos para pero por que una y",
        praise="""acogedor* agradable* amable* bonit* buen* cómod* encant* excelente* gust* limpia* limpio* maravill*
            perfect* precios* recomend* recomiend* sueño tranquil* volver*""",
        complaint="""decepci* horrible* incómod* mal mala malas malo malos peligros* pequeñ* pésim* problema* rota roto*
            ruido* suci*""",
        negation="nada ni no nunca sin",
    ),
    "fr": Lexicon(
        common="à avec dans des du est et était l la le les mais nous pas pour très trop une",
        praise="""accueillant* adoré* agréable* beau belle* bon bonne* calme* charmant* confortable* excellent*
            magnifique* parfait* propre* recommand* superbe*""",
        complaint="bruit* bruyant* cassé* dangereu* décev* déçu* horrible* inconfortable* manqu* mauvais* sale sales",
        negation="aucun aucune jamais pas sans",
    ),
    "de": Lexicon(
        common="aber das der die ein eine im ist mit nicht sehr und uns unser war waren wir",
        praise="""angenehm* bequem* empfehl* freundlich* gefiel* gemütlich* gut gute* perfekt* ruhig* sauber* schön*
            toll* wunderbar* wunderschön*""",
        complaint="""dreckig* enttäusch* gefährlich* kaputt* laut laute* lärm* schlecht* schmutz* unbequem*
            unfreundlich*""",
        negation="kein* nicht nie ohne",
    ),
    "ru": Lexicon(
        common=r"\p{IsCyrillic}*",
        praise="замечательн* отличн* понрав* прекрасн* приятн* рекоменд* тих* удобн* уютн* хорош* чист*",
        complaint="гряз* неудобн* опасн* плох* разочаров* сломан* тесн* ужас* шум*",
        negation="без не нет",
    ),
    "zh": Lexicon(
        common=r"\p{IsHan}",
        praise="喜欢 干净 安静 舒适 舒服 推荐 满意 还来 热情 方便",
        complaint="失望 危险 吵 脏 糟糕 差",
        negation="不 没",
    ),
}

# Languages that are written without spaces between words.
UNSPACED_LANGUAGES = ("zh",)
