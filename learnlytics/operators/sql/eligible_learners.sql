SELECT userid, uid, groupid FROM users WHERE roleid = 1
