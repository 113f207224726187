"""Raw rows of the hand-worked end-to-end case (made up for the tests)."""

LEADS = [
    (" STU000001 ", "Ada", "+66 81-234-5678", "North", "10", "05/03/2024 09:00", "Facebook Ads"),
    ("STU000001", "Ada Old", "0800000000", "North", "9", "2024-01-10 08:00:00", "google"),
    ("STU000002", "Bo", "081-111-2222", "South", "11", "2024-03-01 23:59:00", "Online Webinar"),
    ("STU000003", "Cy", "812345678", "East", "12", "2024-01-31 10:00:00", "School Fair"),
    ("STU000003", "Cy Undated", "0899999999", "East", "12", "not a date", "tiktok"),
    ("STU000004", "Di", None, "West", "10", "31/02/2024 10:00", "school_fair"),
    ("stu000005", "Ed", "0812345678", "West", "10", "2024-02-01 00:00:00", "organic"),
    (None, "Flo", "0812345678", "West", "10", "2024-02-01 00:00:00", "referral"),
]
LEARNING = [
    ("STU000001", "2024-03-31 09:00:00", "Quiz Submit", "math", "1", "30", "web"),
    ("STU000001", "03/30/2024 10:00", "QUIZ  SUBMIT", "math", "1", "30", "web"),
    ("STU000001", "2024-03-24 12:00:00", "video play", "math", "2", "60", "ios"),
    ("STU000001", "03/05/2024 08:00", "quiz_submit", "math", "2", "60", "ios"),
    ("STU000001", "2024-03-01 12:00:01", "login", "math", "2", "0", "ios"),
    ("STU000002", "2024-03-01 12:00:00", "login", "art", "1", "60", "web"),
    ("STU000003", "2024-03-20 10:00:00", " quiz submit", "art", "1", "12.9", "web"),
    ("STU000003", "2024-03-29 10:00:00", "login", "art", "1", "-5", "web"),
    ("STU000003", "2024-03-29 11:00:00", "login", "art", "1", None, "web"),
    ("STU000003", "30/03/2024 10:00", "login", "art", "1", "5", "web"),
    ("STU000003", None, "login", "art", "1", "5", "web"),
    ("STU000099", "2024-03-31 12:00:00", "login", "art", "1", "5", "web"),
]
SALES = [
    ("STU000001", "ORD000000001", "2024-03-10 10:00:00", "Algebra", "full_course", "1500", "paid"),
    ("STU000001", "ORD000000001", "2024-03-10 10:00:00", "Algebra", "full_course", "1500", "paid"),
    ("STU000001", " ORD000000002 ", "2024-03-12", "Notes", "ebook", "10.005", "complete"),
    ("STU000002", "ORD000000003", "2024-03-02 10:00:00", "Taster", "trial_course", "499", "success"),
    ("STU000002", "ORD000000004", "2024-03-03 10:00:00", "Algebra", "full_course", "1500", "PAID"),
    ("STU000003", "ORD000000005", "2024-03-04 10:00:00", "Unknown", None, "900", "completed"),
    ("STU000003", "ORD5", "2024-03-04 10:00:00", "Algebra", "full_course", "1500", "success"),
    ("STU000004", "ORD000000006", "04/03/2024 10:00", "Algebra", "full_course", "1,200", "success"),
    ("STU000004", "ORD000000007", "2024-03-05 10:00:00", "Algebra", "full_course", "1500", "failed"),
]
