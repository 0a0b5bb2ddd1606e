"""A small labelled table of personal data, for training the field.

All texts are made up.  Personal data stands in braces after its kind.  Many are
written in ways that the patterns do not know: spelled out, without a country code,
or with a digit wrong.  The others show numbers that are nobody's.
"""

EXAMPLES = """
Write to {email:jane dot doe at example dot org} before Friday.
You can reach me at {email:m.lopez (at) example.com} or by post.
Questions go to {email:support [at] example [dot] net} at any time.
Send the form to {email:o.brien@example} and wait for an answer.
Her address is {email:anna_k at mail dot example dot com} as before.
Mail {email:team@localhost} if the server is down.
Contact {email:r.weber[at]example.de} for details.
Please ask {email:info (at) example (dot) org} about prices.
Call {phone:030 1234 5678} after six in the evening.
Her number is {phone:(555) 010-2345} and she picks up late.
Ring {phone:555-0199} and ask for the manager.
My mobile is {phone:0170 5550123} if you need me.
Fax {phone:+1 555 010 23456789012} was never answered.
The office is at {phone:555.010.7788} on weekdays.
Dial {phone:0044 20 7946 0123} from abroad.
Text {phone:(020) 7946-0991} to stop this.
The card {card:4111 1111 1111 1112} was refused.
Pay with {card:5500-0000-0000-0005} before noon.
He read out {card:4012888888881882} on the phone.
Card number {card:3782 822463 10005} expires soon.
Charge {card:6011 0009 9013 9425} for both nights.
Use {card:4222 2222 2222 2} for the deposit.
The server {ip:10.0.0.256} does not answer.
Log in from {ip:192.168.300.12} only.
We blocked {ip:999.12.13.14} last night.
Requests came from {ip:172.16.0.1/24} all day.
The router {ip:192.168.1.x} was replaced and {ip:10.1.2.3:8080} was added.
The book has 312 pages in 14 chapters.
In 1984 there were 27 members, in 1991 only 12.
It costs 19.99 or 3 for 50 dollars.
Version 2.4.1 fixed 38 errors of version 2.4.
The match ended 3:2 after 120 minutes.
Order 66120 arrived on 2024-05-17 at 14:30.
About 1,250,000 people live within 30 km.
See section 4.2.1 on page 88 for more.
Mix 250 g of flour with 2 eggs and bake for 45 minutes.
Room 101 is on floor 1 of building 7.
The dot at the end is no mistake and 5 of 6 agree.
He ran 42.195 km in 2:59:59 that year.
Follow @news and @sports for 24 hours of results.
Licence 2.0 was granted in 2004 to 3 firms.
"""
