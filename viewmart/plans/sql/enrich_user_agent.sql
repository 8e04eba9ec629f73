SELECT id, user_agent, browser, os FROM labelled
