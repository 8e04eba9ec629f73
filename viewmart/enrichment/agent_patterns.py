"""Built-in patterns for the browsers, apps, bots and operating systems in e-commerce traffic.

The first match wins, so specific products precede the generic tokens their user agents also
contain: Edge includes Chrome, Chrome includes Safari, and iOS includes Mac OS X. ``$1`` is
replaced with the first capture group, verbatim.
"""

BOT_PATTERNS = (
    (r"facebookexternalhit/|facebookcatalog/", "FacebookBot"),
    (
        r"\b(Googlebot-(?:Image|Mobile|News|Video)|AdsBot-Google|Mediapartners-Google)",
        "$1",
    ),
    (r"\b(Google-InspectionTool|GoogleOther|Storebot-Google|FeedFetcher-Google)", "$1"),
    (r"GoogleImageProxy", "GmailImageProxy"),
    (r"\b(Slackbot-LinkExpanding|Slack-ImgProxy|ChatGPT-User|YahooMailProxy)", "$1"),
    (
        r"(Yahoo! Slurp|BingPreview|Baiduspider|Bytespider|PetalBot|Sogou web spider)",
        "$1",
    ),
    (
        r"\b(ia_archiver|heritrix|Nutch|Qwantify|Feedly|Embedly|Datadog Agent|Site24x7)\b",
        "$1",
    ),
    (r"Pingdom", "PingdomBot"),
    (r"StatusCake", "StatusCakeBot"),
    (r"\b([A-Za-z][\w.-]{0,40}(?:[Bb]ot|[Ss]pider|[Cc]rawler))(?:/|[ ]v?\d)", "$1"),
    # Without a version, require the product token position to avoid matching "Cubot" phones.
    (
        r"(?:^|compatible; )([A-Za-z][\w.-]{0,40}(?:[Bb]ot|[Ss]pider|[Cc]rawler))\b",
        "$1",
    ),
)

HTTP_CLIENT_PATTERNS = (
    (r"^python-requests/", "Python Requests"),
    (r"^Python/[\d.]+ aiohttp/", "Python aiohttp"),
    (
        r"^(curl|Wget|okhttp|Go-http-client|Python-urllib|Java|Scrapy|PostmanRuntime|axios)/",
        "$1",
    ),
    (
        r"^(Apache-HttpClient|libwww-perl|GuzzleHttp|node-fetch|python-httpx|HTTPie|aria2)/",
        "$1",
    ),
    (
        r"^(insomnia|RestSharp|PycURL|Faraday|Dart|reqwest|aws-cli|Boto3|rclone)[/ ]",
        "$1",
    ),
    (r"(HeadlessChrome|PhantomJS|Cypress)/", "$1"),
)

MAIL_AND_MEDIA_PATTERNS = (
    (r"Outlook-(iOS|Android)/", "Outlook-$1"),
    (r"Microsoft Outlook|MSOffice \d", "Outlook"),
    (r"(MacOutlook|Thunderbird|Postbox|Airmail|Superhuman)[/ ]", "$1"),
    (r"Lotus-Notes/", "Lotus Notes"),
    (r"^(iTunes|VLC|Kodi|Roku|Spotify|WhatsApp|Viber)/", "$1"),
)

APP_PATTERNS = (
    (r"FBAN/Messenger|FB_IAB/(?:MESSENGER|Orca)", "Facebook Messenger"),
    (r"\[FB(?:AN|_IAB)/", "Facebook"),
    (r"(Instagram|Pinterest|Snapchat|Flipboard)[ /]", "$1"),
    (r"musical_ly|BytedanceWebview", "TikTok"),
    (r"\bLine/\d", "LINE"),
    (r"LinkedInApp", "LinkedIn"),
    (r"Twitter for |TwitterAndroid", "Twitter"),
    (r"MicroMessenger/", "WeChat"),
    (r"\bGSA/\d", "Google"),
    (r"Slack(?:_SSB)?/\d", "Slack Desktop Client"),
    (r"Electron/", "Electron"),
)

BRANDED_BROWSER_PATTERNS = (
    (r"Edg(?:A|iOS)/|Windows Phone .{0,200}Edge/", "Edge Mobile"),
    (r"Edge?/\d", "Edge"),
    (r"Opera Mini|OPiOS/", "Opera Mini"),
    (r"Mobile Safari.{0,100}OPR/|Opera Mobi", "Opera Mobile"),
    (r"\bOPT/\d", "Opera Touch"),
    (r"\bCoast/\d", "Opera Coast"),
    (r"OPR/\d|Opera[/ ]\d", "Opera"),
    (r"SamsungBrowser/", "Samsung Internet"),
    (r"YaBrowser/", "Yandex Browser"),
    (r"UC ?Browser|UCWEB", "UC Browser"),
    (r"coc_coc_browser/", "Coc Coc"),
    (r"HuaweiBrowser/", "Huawei Browser"),
    (r"MQQBrowser/", "QQ Browser Mobile"),
    (r"QQBrowser/", "QQ Browser"),
    (r"(?:baidubrowser|BIDUBrowser)[/ ]", "Baidu Browser"),
    (r"MetaSr \d", "Sogou Explorer"),
    (r"Silk/\d", "Amazon Silk"),
    (r"Mobile.{0,100}(?:DuckDuckGo|Ddg)/", "DuckDuckGo Mobile"),
    (r"(?:DuckDuckGo|Ddg)/", "DuckDuckGo"),
    (r"Ecosia android@", "Ecosia Android"),
    (r"Ecosia ios@", "Ecosia iOS"),
    (r"PaleMoon/", "Pale Moon"),
    (r"Comodo_Dragon/", "Comodo Dragon"),
    (r"SailfishBrowser/", "Sailfish Browser"),
    (r"(?:Navigator|Netscape6?)/\d", "Netscape"),
    (
        r"(MiuiBrowser|VivoBrowser|HeyTapBrowser|OculusBrowser|Mint Browser|Quark|Puffin)/",
        "$1",
    ),
    (
        r"\b(Vivaldi|Whale|Brave|Maxthon|Chromium|Iron|Sleipnir|Falkon|qutebrowser|Otter)/",
        "$1",
    ),
    (
        r"(SeaMonkey|Waterfox|LibreWolf|Basilisk|Iceweasel|IceCat|K-Meleon|Camino)/",
        "$1",
    ),
    (r"(Epiphany|Konqueror|Midori|OmniWeb|iCab|NetFront|QtWebEngine)/", "$1"),
    (r"^(Lynx|ELinks|Links|w3m|Dillo|NetSurf)[/ ]", "$1"),
)

ENGINE_PATTERNS = (
    (r"FxiOS/", "Firefox iOS"),
    (r"(?:Mobile|Tablet);.{0,200}Firefox/|Fennec/", "Firefox Mobile"),
    (r"Firefox/\d", "Firefox"),
    (r"CriOS/", "Chrome Mobile iOS"),
    (r"(?:; wv\)|Version/).{0,200}Chrome/\d", "Chrome Mobile WebView"),
    (r"Chrome/[\d.]+ Mobile", "Chrome Mobile"),
    (r"Chrome/\d", "Chrome"),
    (r"IEMobile[ /]", "IE Mobile"),
    (r"MSIE \d|Trident/\d", "IE"),
    (r"BB10;|PlayBook;|BlackBerry.{0,200}WebKit", "BlackBerry WebKit"),
    (r"^BlackBerry", "BlackBerry"),
    (r"NokiaBrowser/|BrowserNG/", "Nokia Browser"),
    (r"Android \d", "Android"),
    # Apps that use Apple's CFNetwork library start the user agent with their own name.
    (r"^MobileSafari/.{0,40}CFNetwork/", "Mobile Safari"),
    (r"^([^/]{1,100})/\S{1,40} CFNetwork/", "$1"),
    (r"CFNetwork/", "CFNetwork"),
    (r"(?:iPhone|iPad|iPod).{0,200}Version/.{0,100}Safari", "Mobile Safari"),
    (r"iPhone|iPad|iPod", "Mobile Safari UI/WKWebView"),
    (r"Version/.{0,100}Safari/", "Safari"),
    (r"Macintosh.{0,100}AppleWebKit/[\d.]+ \(KHTML, like Gecko\)$", "Apple Mail"),
)

BROWSER_PATTERNS = (
    *BOT_PATTERNS,
    *HTTP_CLIENT_PATTERNS,
    *MAIL_AND_MEDIA_PATTERNS,
    *APP_PATTERNS,
    *BRANDED_BROWSER_PATTERNS,
    *ENGINE_PATTERNS,
)

OS_PATTERNS = (
    (r"(Windows (?:Phone|Mobile))", "$1"),
    (r"Windows (?:NT|XP|ME|CE|9[58]|2000|1[01])|\bWin(?:NT|9[58]|32)\b", "Windows"),
    (r"KAIOS/", "KaiOS"),
    (r"CrKey[ /]", "Chromecast"),
    (r"(Android|Tizen|Sailfish|MeeGo|Bada)", "$1"),
    (r"Apple ?TV|tvOS", "tvOS"),
    (r"[Ww]atch ?OS", "WatchOS"),
    (r"iPhone|iPad|iPod|CriOS/|\biOS\b", "iOS"),
    (r"CrOS ", "Chrome OS"),
    (r"Mac OS X|macOS|Darwin/[\d.]+ \((?:x86_64|i386|arm64)\)", "Mac OS X"),
    (r"CFNetwork/.{0,40}Darwin/", "iOS"),
    (r"Mac_PowerPC", "Mac OS"),
    (r"RIM Tablet OS", "BlackBerry Tablet OS"),
    (r"BB10;|BlackBerry", "BlackBerry OS"),
    (r"Symbian|SymbOS", "Symbian OS"),
    (r"\((?:Mobile|Tablet);.{0,100}Firefox/", "Firefox OS"),
    (r"(Web0S|webOS|Roku)", "$1"),
    (
        r"(Ubuntu|Kubuntu|Fedora|Debian|CentOS|Red Hat|openSUSE|Linux Mint|Arch Linux)",
        "$1",
    ),
    (r"(Gentoo|Slackware|Mageia|Mandriva|SUSE)", "$1"),
    (r"(FreeBSD|OpenBSD|NetBSD)", "$1"),
    (r"SunOS", "Solaris"),
    (r"Linux|linux-gnu", "Linux"),
)
