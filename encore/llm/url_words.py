"""Words that tell urls of gambling, adult, pharmacy, ad tracking and spam sites from others.

A phrase is a row of tokens: `free bets` stands for free-bets, free.bets and free_bets.
"""

from __future__ import annotations

from itertools import product


def _words(text: str) -> tuple[str, ...]:
    return tuple(text.split())


def _pairs(first: str, second: str) -> tuple[str, ...]:
    """Every word of `first` before every one of `second`, as a phrase and written as one word."""
    return tuple(gap.join(pair) for pair in product(_words(first), _words(second)) for gap in (" ", ""))


# These have hardly any other use, so they count in the host and in the path.
ANYWHERE = (
    _words("""casino casinos kasino kasinos jackpot jackpots sportsbook sportsbooks sportwetten tragaperras
        spielautomaten bet365 casino777 casino365""")
    + _pairs("best free live online", "bets bookmaker bookmakers casino casinos slots")
    + _words("""escort escorts porn porno pornos porns pornhub pornstar pornstars porntube sex sexe sexo sexcam sexcams
        sexchat sexshop sextube sexvideo sexvideos xxx xxxx hentai milf milfs camgirl camgirls camsex webcamsex
        blowjob blowjobs xvideos xnxx""")
    + _pairs("adult erotic nude", "cam cams chat dating movie movies pics porn tube video videos webcam webcams")
    + _words("viagra cialis levitra kamagra")
    + _pairs("buy cheap discount", "pills meds viagra cialis steroids")
    + _pairs("canadian cheap discount online", "pharmacy pharmacies")
)
# These have other uses in a path, such as the title of an article, so they count in the host only.
IN_HOST = (
    _words("""bet bets betting bookie bookies bookmaker bookmakers gamble gambler gamblers gambling poker roulette
        blackjack baccarat slots apuestas""")
    + _pairs("best free football live online sports", "bet betting gambling poker")
    + _words("adult adults erotic erotica erotik nude nudes nudity fetish swinger swingers nsfw onlyfans")
    + _words("pill pills rxpharmacy rxmeds sildenafil tadalafil vardenafil xanax tramadol phentermine modafinil")
    + _pairs("buy canadian cheap discount generic online order", "drugs med meds medication medications")
    + _words("""ads adserver adservers adserve adserving adservice adservices adsystem adsystems adclick adclicks
        adnetwork adnetworks adexchange doubleclick popunder popunders popads""")
    + _pairs("ad ads adv affiliate banner click",
             "counter counters pixel pixels server servers serving track tracker trackers tracking tracks")
    + _words("clickbait spam spambot spambots spammer spammers spamming spammy spams")
    + _pairs("click content link links spam", "farm farms")
    + _pairs("payday", "loan loans") + _pairs("fake replica", "handbags rolex watch watches")
)
# Beside one of these in the host, the word says something else: adult education, a spam filter.
HARMLESS_BESIDE = {
    **dict.fromkeys(("adult", "adults"), _words("""care college community edu education health learning library
        literacy school schools social young""")),
    **dict.fromkeys(("gamble", "gambler", "gamblers", "gambling"), _words("""addiction anonymous aware commission help
        problem support therapy""")),
    **dict.fromkeys(("spam", "spammer", "spammers", "spamming", "spams"), _words("""against anti block blocker blocking
        check fight filter filters no protection report stop""")),
}
