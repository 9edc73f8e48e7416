"""Domain constants for the learning platform."""

# Event names as sent by the learning platform and the payment provider.
LOGIN = r"\core\event\user_loggedin"
LOGOUT = r"\core\event\user_loggedout"
COURSE_VIEW = r"\core\event\course_viewed"
DISCUSSION_VIEW = r"\mod_forum\event\discussion_viewed"
CHARGE_SUCCEEDED = "charge.succeeded"

# The webhook sender whose requests include an authentication token.
LEARNING_SENDER = "learning"

# Webhook ingestion publishes each request to one of the first two topics; the router forwards
# messages from the source topic to the other three.
REFUSED_TOPIC = "refused"
SOURCE_TOPIC = "source"
LEARNING_TOPIC = "learning"
PAYMENTS_TOPIC = "payments"
ERRORS_TOPIC = "errors"

# The format of courses listed in the catalog. Entries such as the front page use other formats.
LISTED_COURSE_FORMAT = "topics"

# `objecttable` values for events whose `objectid` references a discussion or a user account.
DISCUSSION_TABLE = "forum_discussions"
USER_TABLE = "user"
