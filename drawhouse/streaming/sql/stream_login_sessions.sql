-- include reports/login_sessions
