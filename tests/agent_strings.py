"""Synthetic user agent strings, hand-labelled with browser and operating system."""

WEBKIT = "AppleWebKit/537.36 (KHTML, like Gecko)"
WINDOWS_USER_AGENT = (
    f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) {WEBKIT} Chrome/120.0 Safari/537.36"
)
ANDROID_USER_AGENT = (
    f"Mozilla/5.0 (Linux; Android 13; Cubot) {WEBKIT} Chrome/120.0 Mobile Safari/537.36"
)
IPHONE_USER_AGENT = (
    f"Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) {WEBKIT} Mobile/15E148"
)
FIREFOX_USER_AGENT = (
    "Mozilla/5.0 (X11; Linux x86_64; rv:102.0) Gecko/20100101 Firefox/102.0"
)

# The suffix each product appends to the user agent of its underlying engine.
BROWSER_SUFFIXES = {
    (WINDOWS_USER_AGENT, "Windows"): {
        "Vivaldi/6.5": "Vivaldi",
        "YaBrowser/24.1": "Yandex Browser",
        "Whale/3.24": "Whale",
        "coc_coc_browser/120.0": "Coc Coc",
        "QQBrowser/12.1": "QQ Browser",
        "SE 2.X MetaSr 1.0": "Sogou Explorer",
        "Maxthon/7.1": "Maxthon",
        "Comodo_Dragon/52.15": "Comodo Dragon",
        "Sleipnir/6.5": "Sleipnir",
        "Ddg/17.2": "DuckDuckGo",
        "Electron/28.1": "Electron",
        "Electron/28.1 Slack/4.36": "Slack Desktop Client",
        "Falkon/23.08 QtWebEngine/5.15": "Falkon",
        "Cypress/13.6": "Cypress",
    },
    (ANDROID_USER_AGENT, "Android"): {
        "": "Chrome Mobile",
        "EdgA/120.0": "Edge Mobile",
        "OPR/79.2": "Opera Mobile",
        "OPT/2.9": "Opera Touch",
        "UCBrowser/13.4": "UC Browser",
        "HuaweiBrowser/14.0": "Huawei Browser",
        "XiaoMi/MiuiBrowser/14.4": "MiuiBrowser",
        "MQQBrowser/14.6": "QQ Browser Mobile",
        "baidubrowser/7.19": "Baidu Browser",
        "Silk/120.3": "Amazon Silk",
        "DuckDuckGo/5": "DuckDuckGo Mobile",
        "(Ecosia android@120.0)": "Ecosia Android",
        "MicroMessenger/8.0": "WeChat",
        "[FB_IAB/Orca-Android;FBAV/439.0]": "Facebook Messenger",
        "musical_ly_32.9": "TikTok",
        "Puffin/9.10": "Puffin",
    },
    (IPHONE_USER_AGENT, "iOS"): {
        "FxiOS/121.0": "Firefox iOS",
        "EdgiOS/120.0": "Edge Mobile",
        "OPiOS/16.0": "Opera Mini",
        "Coast/5.04": "Opera Coast",
        "GSA/297.0": "Google",
        "Line/13.21": "LINE",
        "[LinkedInApp]": "LinkedIn",
        "Snapchat/12.66": "Snapchat",
        "[Pinterest/iOS]": "Pinterest",
        "Twitter for iPhone/10.22": "Twitter",
    },
    (FIREFOX_USER_AGENT, "Linux"): {
        "PaleMoon/32.5": "Pale Moon",
        "Waterfox/6.0": "Waterfox",
        "SeaMonkey/2.53": "SeaMonkey",
        "Basilisk/20231101": "Basilisk",
        "Iceweasel/38.2": "Iceweasel",
        "Thunderbird/115.6": "Thunderbird",
        "Navigator/9.0": "Netscape",
    },
    ("", "Other"): {
        "Slackbot 1.0 (+https://chat.example/robots)": "Slackbot",
        "Slackbot-LinkExpanding 1.0": "Slackbot-LinkExpanding",
        "Mozilla/5.0 (compatible; Googlebot)": "Googlebot",
        "Mozilla/5.0 (compatible; bingbot/2.0)": "bingbot",
        "Mozilla/5.0 (compatible; AhrefsBot/7.0)": "AhrefsBot",
        "Mozilla/5.0 (compatible; MJ12bot/v1.4.8)": "MJ12bot",
        "Mozilla/5.0 (compatible; Yahoo! Slurp)": "Yahoo! Slurp",
        "Mozilla/5.0 (compatible; Baiduspider-render/2.0)": "Baiduspider",
        "Googlebot-Image/1.0": "Googlebot-Image",
        "TelegramBot (like TwitterBot)": "TelegramBot",
        "facebookexternalhit/1.1": "FacebookBot",
        "Pingdom.com_bot_version_1.4": "PingdomBot",
        "ia_archiver": "ia_archiver",
        "python-requests/2.31.0": "Python Requests",
        "Python/3.11 aiohttp/3.9.1": "Python aiohttp",
        "Go-http-client/2.0": "Go-http-client",
        "okhttp/4.12.0": "okhttp",
        "libwww-perl/6.72": "libwww-perl",
        "Java/17.0.9": "Java",
        "Lynx/2.9.0 libwww-FM/2.14 SSL-MM/1.4.1": "Lynx",
        "w3m/0.5.3": "w3m",
        "Dillo/3.0.5": "Dillo",
        "VLC/3.0.20 LibVLC/3.0.20": "VLC",
        "WhatsApp/2.23.20": "WhatsApp",
    },
}

LABELLED_AGENTS = [
    *(
        (f"{base_agent} {suffix}".strip(), browser, os_name)
        for (base_agent, os_name), suffixes in BROWSER_SUFFIXES.items()
        for suffix, browser in suffixes.items()
    ),
    (
        "Microsoft Office/16.0 (Windows NT 10.0; Microsoft Outlook 16.0; Pro)",
        "Outlook",
        "Windows",
    ),
    (
        "Mozilla/4.0 (compatible; MSIE 7.0; Windows NT 10.0; MSOffice 16)",
        "Outlook",
        "Windows",
    ),
    ("Mozilla/4.0 (compatible; MSIE 5.0; Mac_PowerPC)", "IE", "Mac OS"),
    ("ShopApp/4.2 CFNetwork/1490.0.4 Darwin/23.2.0", "ShopApp", "iOS"),
    ("ShopApp/4.2 CFNetwork/1128.0.1 Darwin/19.6.0 (x86_64)", "ShopApp", "Mac OS X"),
    ("MobileSafari/604.1 CFNetwork/1490.0.4 Darwin/23.2.0", "Mobile Safari", "iOS"),
    ("Wget/1.21.4 (linux-gnu)", "Wget", "Linux"),
    ("Links (2.29; FreeBSD 14.0 amd64; text)", "Links", "FreeBSD"),
    ("Roku/DVP-12.5", "Roku", "Roku"),
    ("BlackBerry9700/5.0.0 Profile/MIDP-2.1", "BlackBerry", "BlackBerry OS"),
    (
        "Mozilla/5.0 (Mobile; rv:48.0) Gecko/48.0 Firefox/48.0 KAIOS/2.5",
        "Firefox Mobile",
        "KaiOS",
    ),
    (
        "Mozilla/5.0 (Mobile; rv:26.0) Gecko/26.0 Firefox/26.0",
        "Firefox Mobile",
        "Firefox OS",
    ),
    (
        "Mozilla/5.0 (X11; SunOS i86pc; rv:52.0) Gecko/20100101 Firefox/52.0",
        "Firefox",
        "Solaris",
    ),
    (
        "Mozilla/5.0 (MSIE 10.0; Windows Phone 8.0; IEMobile/10.0)",
        "IE Mobile",
        "Windows Phone",
    ),
    (
        f"Mozilla/5.0 (SymbianOS/9.4) {WEBKIT} BrowserNG/7.1",
        "Nokia Browser",
        "Symbian OS",
    ),
    (
        f"Mozilla/5.0 (X11; CrOS x86_64 14541.0) {WEBKIT} Chrome/120.0",
        "Chrome",
        "Chrome OS",
    ),
    (
        f"Mozilla/5.0 (Linux; Tizen 6.0) {WEBKIT} SamsungBrowser/4.0",
        "Samsung Internet",
        "Tizen",
    ),
    (
        f"Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) {WEBKIT}",
        "Apple Mail",
        "Mac OS X",
    ),
]
